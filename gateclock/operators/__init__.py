"""DataFrame transformations for the data model layers: raw rows, staged flights, additive facts and the three marts."""
