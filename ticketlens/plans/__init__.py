"""Plans that compose the operators: the model graph and the refresh jobs."""
