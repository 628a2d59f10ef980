"""DataFrame transformations for data preparation and download counting."""
