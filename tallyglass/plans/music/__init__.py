"""The song study: how tempo and audio features correlate with stream counts.

The input can contain duplicate tracks. Analyses count every row unless they specify distinct
tracks. Names are compared exactly, and a joint credit is treated as a single artist.
"""
