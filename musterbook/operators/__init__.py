"""Generic DataFrame operators that are independent of the catalog's tables."""
