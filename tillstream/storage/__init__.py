"""Storage for job tables, checkpoints and reports on a shared file system."""
