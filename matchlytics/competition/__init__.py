"""Player performance metrics: streaks, head-to-head records, leaderboards and ratings."""
