"""DataFrame -> DataFrame operators of the bronze and silver layers."""
