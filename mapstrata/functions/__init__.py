"""Column functions.

Each function takes Spark SQL expression strings (such as column names) and returns one. They are composable,
work in `selectExpr`, `where`, `F.expr` and `spark.sql`, and run entirely in the JVM. An argument may appear
more than once in the generated SQL, so compute expensive expressions in a separate column first.
"""
