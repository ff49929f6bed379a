"""Output writers and the tables that persist job state between runs."""
