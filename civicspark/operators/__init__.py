"""Generic DataFrame operators, independent of sites and imports. All are designed to scale to very large groups."""
