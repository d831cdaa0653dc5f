"""Column expressions and projections: pure, JVM-side building blocks for the operators."""
