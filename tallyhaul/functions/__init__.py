"""Native Spark column expressions that run without Python workers."""
