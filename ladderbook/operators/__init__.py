"""DataFrame transformations. Inputs are staged tables unless documented otherwise."""
