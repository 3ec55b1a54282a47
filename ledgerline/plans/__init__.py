"""Runnable jobs of (spark, tables_dir) and the analytical reports they compose."""
