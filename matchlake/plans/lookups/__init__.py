"""ID-to-name lookup tables and the jobs that apply them to match data."""
