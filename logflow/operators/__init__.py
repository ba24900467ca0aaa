"""DataFrame transformations, independent of storage paths and job parameters."""
