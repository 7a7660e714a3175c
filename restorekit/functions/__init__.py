"""Column expressions: built-in Spark functions only, so every rule stays in
whole-stage code generation."""
