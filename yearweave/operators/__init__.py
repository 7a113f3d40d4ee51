"""DataFrame-to-DataFrame transformations, independent of the input directory layout."""
