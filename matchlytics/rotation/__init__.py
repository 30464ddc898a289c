"""Map usage trends and co-occurrence analysis for planning the map rotation."""
