"""Short-video study: factors associated with views, likes, shares and comments.

The input may contain duplicate videos. Analyses count every row unless they are documented as
using distinct videos.
"""
