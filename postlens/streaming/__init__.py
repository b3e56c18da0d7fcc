"""Incremental streaming jobs that process files added since their last run, then stop."""
