"""DataFrame steps: classification, allocation, flights and reshaping."""
