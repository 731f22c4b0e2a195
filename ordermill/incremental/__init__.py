"""Jobs that update stored tables incrementally from each batch instead of rebuilding them."""
