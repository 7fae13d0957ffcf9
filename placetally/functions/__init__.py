"""Column expressions for payloads, timestamps and text. All of them run inside the JVM."""
