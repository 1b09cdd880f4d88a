"""Reading raw tables, landing files and stored tables, and writing stored results."""
