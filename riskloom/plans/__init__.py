"""Jobs over a folder of input tables: batch reports, refresh, history, exports."""
