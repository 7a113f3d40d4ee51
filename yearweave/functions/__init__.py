"""Native column expressions. All run in the JVM, without Python UDFs."""
