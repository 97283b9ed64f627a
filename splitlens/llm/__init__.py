"""Training-data preparation: token counts, language, duplicates, quality, packing and formatting."""
