"""Physical-plan helpers: size-checked broadcasts, hot-key splitting, lineage cuts."""
