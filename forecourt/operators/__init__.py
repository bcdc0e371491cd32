"""DataFrame transformations that are independent of where the layers are stored."""
