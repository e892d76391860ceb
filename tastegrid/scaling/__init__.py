"""DataFrame utilities that bound task size on large or skewed tables."""
