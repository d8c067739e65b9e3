"""Table storage backends and their overwrite, append and merge operations."""
