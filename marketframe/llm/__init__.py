"""Text-corpus operators: filtering, de-duplicating, mixing and encoding documents and pages."""
