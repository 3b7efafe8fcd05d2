"""The airline study: sales, occupancy, routes and prices.

A booking contains tickets, a ticket contains legs (``ticket_flights``) and each flown leg has a
boarding pass. Unless an analysis says otherwise, duplicate rows and refunds (negative amounts) are
included, while legs and boarding passes that reference unknown flights are excluded. Legs and
passes are aggregated per flight before joining, so high-volume flights do not cause skew.
"""
