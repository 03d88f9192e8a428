"""Column expressions: pure, JVM-side, usable inside any projection."""
