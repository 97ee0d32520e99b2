"""The Bronze, Silver and Gold layers, and the jobs that load and update them."""
