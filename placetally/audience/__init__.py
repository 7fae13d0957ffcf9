"""Audience analytics: user activity and message content."""
