"""Generic DataFrame transformations, independent of domains such as actors, hosts or albums."""
