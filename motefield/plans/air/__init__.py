"""Air quality analyses of the stored records: levels over time, location comparisons and network-wide estimates."""
