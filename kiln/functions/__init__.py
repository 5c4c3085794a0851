"""Column expressions. Everything here runs inside the JVM (whole-stage codegen where Spark allows)."""
