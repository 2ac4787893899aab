"""Spark jobs for periodic snapshot feeds of trending videos.

Raw rows are cleansed into a partitioned snapshot table, modelled as a star
schema with dense surrogate keys and peak-metric facts, checked against the
warehouse's declared rules, staged and published, and ranked; the same
cleansing also runs continuously on arriving files.
"""
