"""Version history queries: current versions, validity ranges and change detection."""
