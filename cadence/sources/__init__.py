"""Reading, checking and maintaining the delivery relations."""
