"""DataFrame transformations that turn nested events into attributed sessions."""
