"""Column expressions: document keys (``keys``) and embedded JSON/XML (``documents``)."""
