"""The reports: one DataFrame-to-DataFrame function per question, grouped by area."""
