"""Pipeline definitions: the dependency graph of operator results and the jobs that write them."""
