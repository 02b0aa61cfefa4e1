"""End-to-end jobs: recreate catalog tables, load landing files, report from the loaded tables."""
