"""Readers for the export arrival log, workbook cells, CSV lines and filter requests, and writers for results."""
