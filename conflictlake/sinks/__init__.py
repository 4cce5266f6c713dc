"""Writers for the lake, report files and catalog tables."""
