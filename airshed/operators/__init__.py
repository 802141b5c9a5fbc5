"""DataFrame transformations between pipeline layers, and the generic operators they are built on."""
