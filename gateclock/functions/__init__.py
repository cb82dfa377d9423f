"""Scalar rules as column expressions. All of them are made of built-in functions, and so run inside the JVM."""
