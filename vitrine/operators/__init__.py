"""Generic DataFrame transformations, independent of any particular collection."""
