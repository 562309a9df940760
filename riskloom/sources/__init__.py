"""Sources: named tables in a folder, intake files and assessment requests."""
