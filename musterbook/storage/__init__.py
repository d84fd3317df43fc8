"""Storage layer: the published store and scratch space on the cluster's shared file system."""
