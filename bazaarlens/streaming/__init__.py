"""Structured Streaming versions of the validation, quarantine and refresh jobs."""
