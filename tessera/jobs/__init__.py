"""One function per analysis taking (spark, tables_dir) and returning its result."""
