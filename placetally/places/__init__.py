"""Place analytics: spelling variants, hierarchy rollups, user movement and audience overlap."""
