"""DataFrame -> DataFrame analyses over the shop's tables."""
