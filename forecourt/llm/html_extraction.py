"""Extract the main text of web pages by voting on content paths within each host.

On a single page, a long sidebar can outscore a short article. Pages from the same host share
templates, so each page scores its containers and votes for their tag-and-class paths. A second pass
then extracts the text under the host's top-ranked paths.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_list,
    concat_ws,
    explode,
    length,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
)

from forecourt.llm.html_tree import Block, Container, Page, parse_page
from forecourt.llm.tasks import map_slices, sanitize_text
from forecourt.operators.joins import Lookup
from forecourt.workspace import checkpoint

# Number of top-ranked host paths attached to each page. The rest are looked up in a separate join.
MAX_PATHS_PER_PAGE = 8
MIN_VOTES = 1.5

# A parent inherits this fraction of a child's weight, so it must add enough text to outscore it.
INHERITED_SHARE = 0.75
ARTICLE_TAG_BONUS = 2.0
ARTICLE_NAME_BONUS = 1.25
HEADLINE_BONUS = 1.75

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_VOTE_SCHEMA = {
    "host": "string",
    "path": "string",
    "text_hash": "long",
    "permille": "int",
}


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its source ``path`` for each ``html`` row.

    ``content_paths`` defaults to ``select_content_paths(pages)``. Each page uses the first of its
    host's paths that contains text, falling back to its own highest-scoring container. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines.

    Null or empty HTML yields an empty text and path. Pages are never truncated. A page whose URL is
    null or has no host is scored on its own. Ties go to the first container. Each input row yields
    one output row, including duplicates and rows without a ``page_id``. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        results = map(main_text, batch["html"].to_pylist(), batch["paths"].to_pylist())
        texts, paths = zip(*results)
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "path": paths,
        }

    if content_paths is None:
        ranked_paths = _rank_paths(pages, MIN_VOTES)
    else:
        ranked_paths = content_paths.select(
            "host", posexplode("paths").alias("rank", "path")
        )
    pages_with_paths = _with_candidate_paths(
        _with_host(pages), checkpoint(ranked_paths)
    )
    schema = "page_id long, url string, text string, path string"
    return map_slices(pages_with_paths, extract_batch, schema, "html")


def select_content_paths(
    pages: DataFrame, *, min_votes: float = MIN_VOTES
) -> DataFrame:
    """Return the ``paths`` with at least ``min_votes`` per ``host``, by descending votes then name.

    Each page splits one vote between its best container and the best non-overlapping one. Votes are
    deduplicated by text hash, so neither duplicate pages nor static template text can win. Votes
    are pre-aggregated within each task, and the text hash spreads large hosts across tasks.
    """
    return _collect_paths_by_host(_rank_paths(pages, min_votes))


def _rank_paths(pages: DataFrame, min_votes: float) -> DataFrame:
    """Return one row per ``host`` and qualifying ``path``. More votes give a lower ``rank``."""

    def compute_votes(batch: pa.RecordBatch) -> dict:
        rows = zip(batch["host"].to_pylist(), batch["html"].to_pylist())
        votes = [
            (host, *vote) for host, html in rows for vote in _compute_path_votes(html)
        ]
        return {
            name: [vote[i] for vote in votes] for i, name in enumerate(_VOTE_SCHEMA)
        }

    pages_with_host = _with_host(pages).filter(col("host") != "").select("host", "html")
    return (
        map_slices(
            pages_with_host,
            compute_votes,
            ", ".join(map(" ".join, _VOTE_SCHEMA.items())),
            "html",
        )
        .groupBy("host", "path", "text_hash")
        .agg(F.max("permille").alias("permille"))
        .groupBy("host", "path")
        .agg(F.sum("permille").alias("permille"))
        .filter(col("permille") >= 1000 * min_votes)
        .select("host", "path", (-col("permille")).alias("rank"))
    )


def _collect_paths_by_host(ranked_paths: DataFrame) -> DataFrame:
    sorted_paths = sort_array(collect_list(struct("rank", "path")))
    return ranked_paths.groupBy("host").agg(sorted_paths["path"].alias("paths"))


def _with_candidate_paths(pages: DataFrame, ranked_paths: DataFrame) -> DataFrame:
    """Add a bounded ``paths`` array that includes the top-ranked host path with text on the page."""
    row_number = F.row_number().over(Window.partitionBy("host").orderBy("rank", "path"))
    top_paths = ranked_paths.withColumn("place", row_number).filter(
        col("place") <= MAX_PATHS_PER_PAGE + 1
    )
    paths = col("paths")
    has_more = col("has_more").eqNullSafe(True)
    path_cols = {
        "has_more": size(paths) > MAX_PATHS_PER_PAGE,
        "paths": F.slice(paths, 1, MAX_PATHS_PER_PAGE),
    }
    host_lookup = Lookup(
        _collect_paths_by_host(top_paths).withColumns(path_cols), "host"
    )
    pages_with_paths = host_lookup.join(pages)
    if host_lookup.table.filter(has_more).isEmpty():
        return pages_with_paths

    overflow_pages = pages_with_paths.filter(has_more).withColumn(
        "page", sha2(_host_scoped_key("html"), 256)
    )
    pages_with_fallback = (
        Lookup(_find_fallback_paths(overflow_pages, ranked_paths), "page")
        .join(overflow_pages)
        .withColumn("paths", array_compact(array_append(paths, col("path"))))
    )
    return pages_with_paths.filter(~has_more).unionByName(
        pages_with_fallback.drop("page", "path")
    )


def _find_fallback_paths(pages: DataFrame, ranked_paths: DataFrame) -> DataFrame:
    """Find the top-ranked ``path`` with text for each ``page`` that has none under its ``paths``."""

    def find_candidates(batch: pa.RecordBatch) -> dict:
        columns = {"page": [], "host": [], "present": []}
        for row in batch.to_pylist():
            page_paths = {
                container.path
                for container in _ScoredPage(parse_page(row["html"])).scores
            }
            row["present"] = (
                list(page_paths) if page_paths.isdisjoint(row["paths"]) else []
            )
            for name, values in columns.items():
                values.append(row[name])
        return columns

    join_key = _host_scoped_key("path").alias("key")
    schema = "page string, host string, present array<string>"
    candidates = map_slices(
        pages.select("page", "host", "paths", "html"), find_candidates, schema, "html"
    )
    return (
        Lookup(ranked_paths.select(join_key, "rank"), "key")
        .join(
            candidates.withColumn("path", explode("present")).select(
                "page", "path", join_key
            ),
            "inner",
        )
        .groupBy("page")
        .agg(F.min(struct("rank", "path"))["path"].alias("path"))
    )


def _host_scoped_key(column: str) -> Column:
    """Build a composite key from the host and ``column``, length-prefixed to avoid collisions."""
    return concat_ws(" ", length("host").cast("string"), "host", column)


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    return pages.select(
        col("page_id").cast("long"), url, host.alias("host"), sanitize_text("html")
    )


def _compute_path_votes(html: str) -> list[tuple[str, int, int]]:
    """Return a page's ``(path, text_hash, permille)`` votes, skipping the body, which needs none."""
    page = _ScoredPage(parse_page(html))
    if not page.scores:
        return []
    best = page.best_of(page.scores)
    non_overlapping = [
        container for container in page.scores if not container.overlaps(best)
    ]
    selected = [best, page.best_of(non_overlapping)] if non_overlapping else [best]
    total_score = sum(map(page.scores.get, selected))
    return [
        (
            c.path,
            xxhash.xxh3_64_intdigest(page.text_of([c]).encode()) >> 1,
            round(1000 * share),
        )
        for c in selected
        if c.path and (share := page.scores[c] / total_score)
    ]


def main_text(html: str, host_paths: list[str] | None = None) -> tuple[str, str]:
    """Return the main text of one page and its source path.

    Uses the first of ``host_paths`` with text, falling back to the highest-scoring container.
    """
    page = _ScoredPage(parse_page(html))
    if not page.scores:
        return "", ""
    fallback = page.best_of(page.scores)
    page_paths = {container.path for container in page.scores}
    path = next(
        (path for path in host_paths or () if path in page_paths), fallback.path
    )
    matches = [container for container in page.scores if container.path == path]
    best = page.best_of(matches)
    # Siblings with the same class are parts of one article. Unnamed siblings may be unrelated.
    parts = [c for c in matches if c.parent is best.parent] if best.named else [best]
    return page.text_of(parts), path


class _ScoredPage:
    """A parsed page with a positive score for each container that has text, in document order."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        # Some templates wrap the whole page in a form, in which case the form is not boilerplate.
        self._forms_count = any(
            b.in_form and b.container.has_headline for b in page.blocks
        ) and (
            sum(
                _block_weight(block) * (1 if block.in_form else -1)
                for block in page.blocks
            )
            > 0
        )
        weights = dict.fromkeys(page.containers, 0.0)
        for block in filter(self._counts, page.blocks):
            weights[block.container] += _block_weight(block)
        for container in reversed(page.containers[1:]):
            weights[container.parent] += (
                _inherited_share(container) * weights[container]
            )
        self.scores = {
            c: weight * _score_multiplier(c)
            for c, weight in weights.items()
            if weight > 0
        }

    def best_of(self, containers) -> Container:
        return max(containers, key=self.scores.get)

    def text_of(self, containers: list[Container]) -> str:
        """Join the containers' text, keeping menu-like blocks only in those marked as articles."""
        return "\n".join(
            block.text
            for container in containers
            for block in self._blocks[container.first_block : container.end_block]
            if self._counts(block) and (container.claims_article or not block.like_menu)
        )

    def _counts(self, block: Block) -> bool:
        return self._forms_count or not block.in_form


def _block_weight(block: Block) -> float:
    """Weight a block by its non-link character count, discounted by link density."""
    return 1 + (len(block.text) - block.link_chars) ** 2 / len(block.text)


def _inherited_share(container: Container) -> float:
    """Return the fraction of a container's weight that propagates to its parent.

    An unnamed section is part of its parent and propagates in full, unless the parent is the body.
    """
    is_subsection = (
        container.tag == "section" and not container.named and container.parent.path
    )
    return 1.0 if is_subsection else INHERITED_SHARE


def _score_multiplier(container: Container) -> float:
    return (
        (ARTICLE_TAG_BONUS if container.tag == "article" else 1)
        * (ARTICLE_NAME_BONUS if container.claims_article else 1)
        * (HEADLINE_BONUS if container.has_headline else 1)
    )
