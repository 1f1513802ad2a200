"""Data sources: paginated services, landed JSON files, streams, and replays of archived tables."""
