"""Pre-import inspection of downloaded files. Nothing in this package reads or modifies a store."""
