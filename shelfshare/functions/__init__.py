"""Column builders: each returns a ``pyspark.sql.Column`` that stays JVM-side."""
