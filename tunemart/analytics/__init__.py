"""Reports on sessions, songs, artists and the audience."""
