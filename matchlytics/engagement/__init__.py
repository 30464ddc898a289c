"""Player engagement metrics: active players, playtime and retention."""
