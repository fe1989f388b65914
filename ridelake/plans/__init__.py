"""Named queries over a folder of tables, one function ``name(spark, tables_dir)`` each.

``reports`` holds read-only queries; ``runs`` holds jobs that write tables, topics or
archives under the session's shared checkpoint folder and return what they wrote,
read back; ``daily`` holds the mart jobs themselves.
"""
