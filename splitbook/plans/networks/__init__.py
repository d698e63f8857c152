"""Graph analyses of recruiter hierarchies, teams and client groups."""
