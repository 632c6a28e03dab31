"""Named jobs of the service.

Stream jobs take ``trigger`` (a processing-time interval; 5 seconds by
default, 60 for topic scoring) and ``available_now``: with ``True`` they
drain the input and return the table they wrote, with ``False`` they run as
a service on the trigger until stopped.
"""
