"""I/O for feed folders, XML files, input tables, the warehouse and scratch space."""
